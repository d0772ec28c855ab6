"""Machine learning models trained on sales history."""

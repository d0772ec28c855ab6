"""Generic DataFrame operators, independent of the retail data model."""

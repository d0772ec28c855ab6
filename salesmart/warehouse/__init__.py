"""The retail data warehouse: staging, cleaning, star schema, reports and audit."""

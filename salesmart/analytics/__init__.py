"""Analytics on the star schema beyond the standard reports."""

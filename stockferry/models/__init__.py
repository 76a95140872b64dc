"""Models for imputing missing legacy values and for forecasting."""

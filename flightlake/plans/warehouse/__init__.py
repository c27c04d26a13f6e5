"""Building, maintaining and validating the star schema."""

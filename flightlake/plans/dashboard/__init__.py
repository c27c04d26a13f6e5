"""Dashboard queries over the star schema."""

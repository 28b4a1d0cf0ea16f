"""Load the star schema from catalog deliveries, validate it and denormalize it."""

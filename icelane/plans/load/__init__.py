"""Jobs that prepare the store and load the three feeds into it."""

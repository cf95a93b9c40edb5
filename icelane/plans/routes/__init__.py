"""Reports that compare the polar route with competing routes."""

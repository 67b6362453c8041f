"""Reports and ratings derived from the warehouse's tables."""

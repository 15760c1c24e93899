"""Machine learning models that refine the neighbour model or provide alternatives to it."""

"""Classical machine learning models applied to the movie table."""

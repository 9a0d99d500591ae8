"""Published views and models built on the stored indicator values."""

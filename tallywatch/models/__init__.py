"""Training data preparation, MLlib fraud model training and model inspection."""

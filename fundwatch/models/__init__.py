"""Models fitted on the tables to predict late or incorrect prices and to find similar funds."""

"""Models that impute missing values in the master list from its existing data.

Each model is deterministic, is trained and applied on Spark, and is saved in the store. Its trial
run also predicts a 20% holdout of the labelled data, so accuracy can be measured.
"""

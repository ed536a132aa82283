"""Train, save and apply the models: delay classifiers, the rate forecaster and a closed-form baseline."""

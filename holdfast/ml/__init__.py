"""Feature preprocessing, training, validation and explainability for churn models."""

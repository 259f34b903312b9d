"""Models for customer clustering, churn classification and revenue forecasting."""

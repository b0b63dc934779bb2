"""DataFrame-to-DataFrame operators: validation, panel, features, evaluation, forecasting."""

"""Missing value imputation, from simple statistics to regression. Observed values are preserved."""

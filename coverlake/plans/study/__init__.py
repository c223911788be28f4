"""The disease-prevalence study: tract features, regression models, the fairness check and risk tiers."""

"""The linear price model: features, fitting, scoring and evaluation."""

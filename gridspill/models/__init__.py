"""The curtailment forecaster, per-region regressions and model evaluation."""

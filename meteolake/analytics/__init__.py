"""Time series, spatial and prediction accuracy analyses of energy potential that extend the gold reports."""

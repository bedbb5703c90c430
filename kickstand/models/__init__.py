"""Models for fleet operations: forecasting, classification, segmentation, hub placement and rebalancing."""

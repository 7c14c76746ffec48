"""Distributed training of forecasts and other models on the snapshot history."""

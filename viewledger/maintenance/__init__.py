"""Correction, downsampling and merge jobs for the stored video history."""

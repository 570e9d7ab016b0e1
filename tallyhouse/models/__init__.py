"""Segmentation, prediction and forecasting models trained on silver sales or the sales fact table.

Each model trains only on order lines up to its ``cutoff`` and returns the later actuals alongside
its predictions, so every run doubles as a backtest.
"""

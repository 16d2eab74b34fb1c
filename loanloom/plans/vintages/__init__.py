"""Vintage analysis: curves, unit economics, cash flows and forecasts by funding month."""

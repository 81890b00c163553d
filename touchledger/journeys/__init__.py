"""User journey analyses: journey length, conversion lag, conversion paths and transitions."""

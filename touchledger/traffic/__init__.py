"""Traffic reports covering overall volume, trends over time and context features."""

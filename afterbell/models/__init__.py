"""Models trained on headlines and on price and flow features."""

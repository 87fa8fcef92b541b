"""Models trained on posts and follows: recommendations, forecasts and topic models."""

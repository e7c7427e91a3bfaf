"""Models trained on the request history."""

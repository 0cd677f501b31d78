"""Feature transformers. ``fit`` learns parameters from training data; ``transform`` applies them to any DataFrame."""

"""Dataset-agnostic DataFrame operators, designed so that no key or group has to fit in a single task."""

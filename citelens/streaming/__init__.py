"""Feature topics: decoding, drains, stateful counts and publishing."""

"""DataFrame operators that keep work distributed under key skew."""

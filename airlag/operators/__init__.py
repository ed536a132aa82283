"""Generic DataFrame operators that are independent of the flight domain and robust to key skew."""

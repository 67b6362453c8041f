"""Generic DataFrame operators. Input column names are passed as arguments."""

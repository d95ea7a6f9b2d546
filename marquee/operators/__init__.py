"""Generic DataFrame -> DataFrame operators; column names, labels and limits are arguments."""

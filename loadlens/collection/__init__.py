"""Transform raw harness recordings into client results and live time series."""

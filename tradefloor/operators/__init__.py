"""DataFrame -> DataFrame operators: indicators, statistics, signals, store analytics."""

"""Generic DataFrame operators that Spark lacks or whose built-in versions perform poorly on skewed keys."""

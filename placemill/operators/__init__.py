"""Generic DataFrame operators, independent of the site being crawled."""

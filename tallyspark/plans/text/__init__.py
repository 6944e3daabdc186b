"""Word, keyword and vocabulary counts over prose lines."""

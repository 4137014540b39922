"""Generic, feed-agnostic DataFrame operators parameterised by column name."""

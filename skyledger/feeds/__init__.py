"""Parse the raw payloads of each feed into typed rows. This package does not write to any table."""

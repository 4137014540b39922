"""Plan the fetcher's next requests to each provider. Plans contain no credentials."""

"""DataFrame -> DataFrame operators over bars, news, sentiment, portfolios and models."""

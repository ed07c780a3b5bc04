"""DataFrame operators: encoding, cleaning, summaries, sampling, text and upserts."""

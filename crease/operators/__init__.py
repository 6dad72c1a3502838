"""DataFrame -> DataFrame building blocks: quality rules, cleaning, upserts and analyses."""

"""DataFrame-to-DataFrame operators for trends, feeds, follows, accounts and dumps."""

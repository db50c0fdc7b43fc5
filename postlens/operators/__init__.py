"""DataFrame-to-DataFrame operators over posts, vectors, requests and answers."""

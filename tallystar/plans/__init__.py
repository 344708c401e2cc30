"""Report definitions over a star schema, and the query plans that compute them."""

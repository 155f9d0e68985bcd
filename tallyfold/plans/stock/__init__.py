"""Daily stock quotes."""

"""The sales fact, the marts and the analyses built on them."""

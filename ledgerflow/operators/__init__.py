"""DataFrame-to-DataFrame operators of the card and block-page reports."""

"""Analytics implemented as DataFrame-to-DataFrame transformations. They do not read source paths themselves."""

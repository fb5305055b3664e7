"""Entity resolution for products and customers that appear under multiple warehouse keys."""

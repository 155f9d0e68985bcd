"""Football results and league standings. Team names are unique only within a league."""

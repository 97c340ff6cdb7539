"""Graph algorithms over locations connected by trips and addresses connected by proximity."""

"""Jobs over the user list and the page-visit log."""

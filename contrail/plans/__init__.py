"""The jobs as DataFrame functions, and reference SQL for checking them."""

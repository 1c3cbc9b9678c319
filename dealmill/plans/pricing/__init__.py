"""Jobs that track prices and stock over time and notify users about them."""

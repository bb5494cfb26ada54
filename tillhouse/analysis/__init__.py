"""Business analyses behind the reports: promotions, inventory, customers and stores."""

"""Business reports built on the marts. All reports exclude cancelled orders."""

"""Job entry points for users and schedulers: validate arguments, write data and report results."""

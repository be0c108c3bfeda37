SELECT from_device, to_device, fastest_s, links FROM fastest

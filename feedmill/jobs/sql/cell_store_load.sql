{{assets}}
